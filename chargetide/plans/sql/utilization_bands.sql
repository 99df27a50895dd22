-- uses: eda_report
SELECT network_id, band, slots, 100 * slots / total_records AS share_pct
FROM eda_report UNPIVOT (slots FOR band IN (discount_slots AS discount, neutral_slots AS neutral, surge_slots AS surge))
