-- uses: priced_periods
FROM priced_periods WHERE twelfths > 0 AND user_id IS NOT NULL AND start_date < until
