-- Purchases without a payment page between view and confirmation.
-- uses: purchases_mart, ordered_moves
FROM purchases_mart p
WHERE NOT EXISTS (
    FROM ordered_moves m
    WHERE m.click_id = p.click_id AND m.folded = '/payment'
      AND m.event_timestamp BETWEEN p.event_timestamp AND p.confirmation_time
)
