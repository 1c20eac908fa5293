-- Ids and names of the three dimensions.
WITH c AS (
  -- Customer dimension from sales: greatest text per column, per nested customer id.
  WITH g AS (
    SELECT customer.id AS customer_id,
    max(customer_name COLLATE "binary") AS raw_name,
    max(customer.first_name COLLATE "binary") AS first_name,
    max(customer.last_name COLLATE "binary") AS last_name,
    max(customer.company_name COLLATE "binary") AS company_name,
    max(customer.phone COLLATE "binary") AS phone,
    max(customer.mobile COLLATE "binary") AS mobile,
    max(customer.fax COLLATE "binary") AS fax,
    max(customer.email COLLATE "binary") AS email,
    max(customer.physical_address1 COLLATE "binary") AS physical_address1,
    max(customer.physical_address2 COLLATE "binary") AS physical_address2,
    max(customer.physical_suburb COLLATE "binary") AS physical_suburb,
    max(customer.physical_city COLLATE "binary") AS physical_city,
    max(customer.physical_postcode COLLATE "binary") AS physical_postcode,
    max(customer.physical_state COLLATE "binary") AS physical_state,
    max(customer.physical_country_id COLLATE "binary") AS physical_country_id,
    max(customer.postal_address1 COLLATE "binary") AS postal_address1,
    max(customer.postal_address2 COLLATE "binary") AS postal_address2,
    max(customer.postal_suburb COLLATE "binary") AS postal_suburb,
    max(customer.postal_city COLLATE "binary") AS postal_city,
    max(customer.postal_postcode COLLATE "binary") AS postal_postcode,
    max(customer.postal_state COLLATE "binary") AS postal_state,
    max(customer.postal_country_id COLLATE "binary") AS postal_country_id,
    max(customer.enable_loyalty COLLATE "binary") AS enable_loyalty,
    max(customer.loyalty_balance COLLATE "binary") AS loyalty_balance,
    max(customer.updated_at COLLATE "binary") AS updated_at,
    max(customer.deleted_at COLLATE "binary") AS deleted_at,
    max(customer.balance COLLATE "binary") AS balance,
    max(customer.year_to_date COLLATE "binary") AS year_to_date,
    max(customer.date_of_birth COLLATE "binary") AS date_of_birth,
    max(customer.sex COLLATE "binary") AS sex,
    max(customer.contact.company_name) AS contact_company_name,
    max(customer.contact.phone) AS contact_phone,
    max(customer.contact.email) AS raw_email
    FROM sales_stored GROUP BY 1
  ), n AS (
    SELECT *, CASE WHEN raw_name IS NULL THEN NULL ELSE array_to_string(list_transform(
          regexp_extract_all(lower(regexp_replace(raw_name, '\s+', ' ', 'g')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
          lambda p: CASE WHEN regexp_matches(p, '^[\p{L}\p{N}]') THEN upper(p[1]) || p[2:] ELSE p END), '') END AS customer_name
    FROM g
  )
  SELECT customer_id, customer_name, first_name, last_name, company_name, phone, mobile, fax, email, physical_address1, physical_address2, physical_suburb, physical_city, physical_postcode, physical_state, physical_country_id, postal_address1, postal_address2, postal_suburb, postal_city, postal_postcode, postal_state, postal_country_id, enable_loyalty, loyalty_balance, updated_at, deleted_at, balance, year_to_date, date_of_birth, sex, contact_company_name, contact_phone,
    CASE WHEN raw_email IS NULL THEN NULL
         WHEN length(raw_email) = 0 THEN coalesce(customer_name, '') || '@NOMAIL'
         ELSE lower(raw_email) END AS contact_email
  FROM n
)
SELECT 'customers' AS table_name, customer_id AS id, customer_name AS name FROM c
UNION ALL
SELECT 'products', id, name FROM products_stored
UNION ALL
SELECT 'suppliers', id, name FROM suppliers_stored
