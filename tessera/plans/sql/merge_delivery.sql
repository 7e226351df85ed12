-- What merging the delivered prices, reports and links makes of each of their lines.
WITH {judged_lines}
SELECT "table", line, outcome FROM judged
