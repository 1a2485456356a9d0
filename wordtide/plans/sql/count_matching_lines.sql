SELECT needle, count(*) FILTER (WHERE contains(line, needle)) AS n
FROM text_lines, (VALUES ('a'), ('b'), ('the'), ('ß'), ('')) AS v(needle)
GROUP BY needle
