-- The registered sites, numbered.
SELECT row_number() OVER (ORDER BY site_id) AS site_sk, * FROM haul_sites
