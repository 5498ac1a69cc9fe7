-- uses: claim_reports
SELECT claim_id, source, service_day AS service_date, claim_day AS claim_date, paid_day AS paid_date,
    claim_amount,
    service_day IS NULL AS invalid_service_date,
    (
        list_count([report.service_date, report.claim_date, report.paid_date])
        - list_count([service_day, claim_day, paid_day])
    )::INT AS n_unreadable
FROM claim_reports AS report
