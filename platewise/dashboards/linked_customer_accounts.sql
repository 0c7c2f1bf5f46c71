-- Each account with all the accounts that it reaches through shared e-mail addresses and phones.
-- uses: account_spend
WITH RECURSIVE contacts AS (
    SELECT id, unnest(['email', 'phone']) AS kind,
           unnest([lower(trim(email, ' ')), regexp_replace(phone, '[^0-9]', '', 'g')]) AS contact
    FROM customers
), links AS (
    SELECT a.id AS here, b.id AS there FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
), reached (customer_id, id) AS (
    SELECT id, id FROM customers UNION SELECT customer_id, there FROM reached JOIN links ON here = id
)
SELECT customer_id, min(id) AS person_id, count(*) AS account_count, sum(spent)::DECIMAL(20, 2) AS person_spent,
       if(person_spent > 1000, 'VIP', if(person_spent > 500, 'Regular', 'New')) AS person_segment
FROM reached JOIN account_spend USING (id)
GROUP BY customer_id
