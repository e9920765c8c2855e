-- Distinct panel rows of one region and nine indicators, with the 2019 value and short name.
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
