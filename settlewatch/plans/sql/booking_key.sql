SELECT bill_id,
       CASE WHEN position('accept|' IN lower(coalesce(booking_tag, ''))) > 0
            THEN regexp_replace(booking_tag, 'accept\|', '', 'gi') ELSE '' END AS booking_key
FROM payer_details
