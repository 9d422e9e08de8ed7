WITH items AS (
    SELECT DISTINCT asset, ts::DATE AS day, code FROM stored_alerts WHERE ts IS NOT NULL
),
antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY code_a, code_b) AS n_antecedent
    FROM (
        SELECT asset, day, a.code AS code_a, nullif(b.code, a.code) AS code_b
        FROM items a JOIN items b USING (asset, day)
        WHERE a.code <= b.code
    )
),
consequents AS (SELECT *, count(*) OVER (PARTITION BY code) AS n_consequent FROM items),
baskets AS (SELECT count(DISTINCT (asset, day)) FROM items)
SELECT code_a, code_b, code AS consequent, count(*) AS n_baskets,
       n_baskets / n_antecedent AS confidence,
       confidence / (n_consequent / (FROM baskets)) AS lift
FROM antecedents JOIN consequents USING (asset, day)
WHERE code <> code_a AND code IS DISTINCT FROM code_b
GROUP BY code_a, code_b, code, n_antecedent, n_consequent
HAVING n_baskets >= 3 AND 500 * n_baskets >= (FROM baskets) AND confidence >= 0.5
