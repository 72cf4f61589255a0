-- The customers, numbered.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, * FROM haul_customers
