-- uses: replace_alert_selectors
FROM shapes WHERE agency_id IN (SELECT agency_selector FROM replace_alert_selectors)
