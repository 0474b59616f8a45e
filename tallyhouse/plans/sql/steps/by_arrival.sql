-- Clean rows numbered as they arrived, with no hold.
SELECT *, client AS account, row_number() OVER (PARTITION BY client ORDER BY seq) AS pos FROM $clean
