SELECT * FROM dq_history
UNION ALL
SELECT *, unnest([TIMESTAMPTZ '2027-01-01 00:00:00+00', TIMESTAMPTZ '2027-01-02 00:00:00+00'])
FROM $quality_report
