-- Each contract with its customer's number, and whether it is in a usage register.
SELECT c.*, customer_number, coalesce(contains(lower(register_name), 'cash'), false) AS is_usage
FROM core_contract c LEFT JOIN core_customer USING (customer_id)
