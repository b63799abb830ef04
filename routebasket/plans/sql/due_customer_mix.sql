SELECT label, value, count(*) AS customers
FROM (
  SELECT unnest(['regularity_class', 'regularity', 'tenure', 'trade', 'cadence']) AS label,
    unnest([regularity_class, regularity, tenure, if(regularity = 'Irregular', NULL, trade), cadence]) AS value
  FROM due_profiles
)
GROUP BY ALL
