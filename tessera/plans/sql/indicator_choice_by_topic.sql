WITH cells AS (
  SELECT DISTINCT area_code, indicator_code, CAST(substr(name, 2) AS INTEGER) AS year
  FROM (UNPIVOT (SELECT area_code, indicator_code, COLUMNS('y20.*') FROM indicator_panel) ON COLUMNS('y20.*') INTO NAME name VALUE value)
), regions AS (
  SELECT region, COUNT(*) AS areas FROM panel_areas WHERE region IS NOT NULL GROUP BY region
), counted AS (
  SELECT r.region, y.year, s.topic, s.indicator_code, r.areas,
    (SELECT COUNT(*) FROM panel_areas a JOIN cells c USING (area_code)
     WHERE a.region = r.region AND c.indicator_code = s.indicator_code AND c.year = y.year) AS observed
  FROM regions r, (SELECT DISTINCT indicator_code, topic FROM indicator_series) s, (SELECT CAST(unnest(range(2010, 2021)) AS INTEGER) AS year) y
)
SELECT region, year, topic, indicator_code, areas, observed, areas - observed AS missing,
  CAST(rank AS INTEGER) AS rank, rank = 1 AND observed > 0 AS chosen
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY region, year, topic ORDER BY areas - observed, indicator_code) AS rank FROM counted)
