-- Ledger lines stripped of surrounding white space, blanks dropped, distinct.
SELECT DISTINCT regexp_replace(line, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS symbol
FROM ledger_lines
WHERE regexp_replace(line, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') <> ''
