-- uses: tariff_decisions, latest_outlooks
SELECT latest_outlooks.*, regime, p_new, rationale
FROM latest_outlooks JOIN tariff_decisions USING (network_id, hour_of_day, day_of_week)
