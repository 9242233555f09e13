SELECT bill_id, coalesce(account_number, '') AS account_number FROM freight_bills
