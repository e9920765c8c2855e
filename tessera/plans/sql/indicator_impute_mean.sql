-- The wide matrix with each gap filled by its column mean.
WITH sel AS (
WITH panel AS (
    SELECT * FROM indicator_panel
    QUALIFY row_number() OVER (PARTITION BY area_code, indicator_code ORDER BY area_code) = 1
)
SELECT p.area_code, p.area_name, a.region, p.indicator_code,
       split_part(p.indicator_name, ' ', 1) AS short_name, p.y2019 AS value
FROM panel p JOIN panel_areas a ON a.area_code = p.area_code
WHERE a.region = 'Borean Highlands'
  AND p.indicator_code IN ('PWR.RUR.HH', 'OUT.PC.K15', 'TRD.GOODS.SH', 'HLT.UNDR.PCT', 'EDU.SEC.ENR',
                           'NET.SRV.PM', 'GOV.DATA.USE', 'LAB.SELF.PCT', 'GEN.LAW.IDX')
),
wide AS (
SELECT area_code, min(area_name) AS area_name,
       max(value) FILTER (WHERE indicator_code = 'PWR.RUR.HH') AS "Rural",
       max(value) FILTER (WHERE indicator_code = 'OUT.PC.K15') AS "Output",
       max(value) FILTER (WHERE indicator_code = 'TRD.GOODS.SH') AS "Goods",
       max(value) FILTER (WHERE indicator_code = 'HLT.UNDR.PCT') AS "Undernourished",
       max(value) FILTER (WHERE indicator_code = 'EDU.SEC.ENR') AS "Enrolment",
       max(value) FILTER (WHERE indicator_code = 'NET.SRV.PM') AS "Certified",
       max(value) FILTER (WHERE indicator_code = 'GOV.DATA.USE') AS "Official",
       max(value) FILTER (WHERE indicator_code = 'LAB.SELF.PCT') AS "Informal",
       max(value) FILTER (WHERE indicator_code = 'GEN.LAW.IDX') AS "Equal"
FROM sel GROUP BY area_code
)
SELECT area_code, area_name,
       coalesce("Rural", avg("Rural") OVER ()) AS "Rural",
       coalesce("Output", avg("Output") OVER ()) AS "Output",
       coalesce("Goods", avg("Goods") OVER ()) AS "Goods",
       coalesce("Undernourished", avg("Undernourished") OVER ()) AS "Undernourished",
       coalesce("Enrolment", avg("Enrolment") OVER ()) AS "Enrolment",
       coalesce("Certified", avg("Certified") OVER ()) AS "Certified",
       coalesce("Official", avg("Official") OVER ()) AS "Official",
       coalesce("Informal", avg("Informal") OVER ()) AS "Informal",
       coalesce("Equal", avg("Equal") OVER ()) AS "Equal"
FROM wide
