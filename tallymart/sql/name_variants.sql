WITH
@include places,
spellings AS (SELECT DISTINCT country_region, province_state FROM places)
SELECT lower(trim(nfc_normalize(country_region))) AS country_key,
       lower(trim(nfc_normalize(province_state))) AS province_key,
       CAST(count(*) AS BIGINT) AS n_spellings
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
