-- Members of the shared register and catalog archives routed to their raw dataset.
SELECT archive, member, landed_at,
       CASE WHEN starts_with(member, 'acteur/') THEN 'raw_acteurs'
            WHEN starts_with(member, 'deport/') THEN 'raw_deports'
            WHEN starts_with(member, 'organe/') THEN 'raw_organes'
            WHEN starts_with(member, 'pays/') THEN 'raw_pays' END AS dataset
FROM (SELECT * FROM register_files UNION ALL SELECT * FROM catalog_files)
WHERE ends_with(member, '.json')
  AND (starts_with(member, 'acteur/') OR starts_with(member, 'deport/')
       OR starts_with(member, 'organe/') OR starts_with(member, 'pays/'))
