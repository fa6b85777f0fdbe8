-- Folded partner names over each sender's current submission: senders naming each and rows.
WITH files AS (SELECT DISTINCT file_id, submission_id, sender_id, uploaded_at FROM landed_files),
subs AS (SELECT submission_id, min(sender_id) AS sender_id, max(uploaded_at) AS t FROM files GROUP BY 1),
cur AS (SELECT sender_id, arg_max(submission_id, (t, submission_id)) AS submission_id FROM subs GROUP BY 1),
p AS (
  SELECT c.sender_id,
    lower(regexp_replace(regexp_replace(partners.partner_name,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
      '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name_key
  FROM partners JOIN files f USING (file_id) JOIN cur c ON c.submission_id = f.submission_id
)
SELECT name_key, count(DISTINCT sender_id) AS senders, count(*) AS rows
FROM p WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1
