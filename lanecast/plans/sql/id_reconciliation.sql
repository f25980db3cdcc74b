-- Template ids never submitted and submitted ids (null included) absent from the template.
WITH sub AS (SELECT DISTINCT load_id FROM submitted_rates), tmpl AS (SELECT DISTINCT load_id FROM load_template)
SELECT load_id, 'missing' AS status FROM tmpl WHERE NOT EXISTS (SELECT 1 FROM sub WHERE sub.load_id = tmpl.load_id)
UNION ALL
SELECT load_id, 'extra' FROM sub WHERE NOT EXISTS (SELECT 1 FROM tmpl WHERE tmpl.load_id = sub.load_id)
