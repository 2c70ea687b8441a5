WITH RECURSIVE visits AS (
  SELECT Provider AS p, BeneID AS b FROM outpatient_claims WHERE Provider IS NOT NULL AND BeneID IS NOT NULL
  UNION
  SELECT Provider, BeneID FROM inpatient_claims WHERE Provider IS NOT NULL AND BeneID IS NOT NULL
),
sizes AS (SELECT p, count(*) AS n FROM visits GROUP BY p),
pairs AS (
  SELECT x.p AS a, y.p AS c, count(*) AS shared
  FROM visits x JOIN visits y ON x.b = y.b AND x.p <> y.p
  GROUP BY x.p, y.p
),
links AS (
  SELECT a, c, shared / (s.n + t.n - shared) AS overlap
  FROM pairs JOIN sizes s ON s.p = a JOIN sizes t ON t.p = c
  WHERE shared >= 3 AND shared / (s.n + t.n - shared) >= 0.05
),
reach AS (
  SELECT a AS p, a AS r FROM links
  UNION
  SELECT reach.p, links.c FROM reach JOIN links ON links.a = reach.r
),
members AS (SELECT p, min(r) AS ring FROM reach GROUP BY p),
rings AS (
  SELECT ring, count(*) AS ring_size,
         count(*) FILTER (p IN (SELECT Provider FROM provider_labels WHERE PotentialFraud = 'Yes')) AS known_fraud
  FROM members GROUP BY ring
)
SELECT p AS provider_id, ring AS ring_id, ring_size, count(*) AS linked_providers, max(overlap) AS highest_overlap, known_fraud
FROM members JOIN rings USING (ring) JOIN links ON links.a = p
GROUP BY p, ring, ring_size, known_fraud
