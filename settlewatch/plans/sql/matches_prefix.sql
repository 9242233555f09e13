SELECT error_message,
       starts_with(lower(error_message), 'invoice has multiple states')
       OR starts_with(lower(error_message), 'mismatch') AS is_provider_error
FROM payment_errors
