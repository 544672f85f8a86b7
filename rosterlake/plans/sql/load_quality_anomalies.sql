WITH defects AS (
    SELECT _loaded_at::DATE AS load_date, unnest(['invalid_email', 'no_birth_date', 'no_document']) AS metric,
        unnest([flag_email_invalido, birth_date IS NULL, flag_sin_documento_identidad]) AS is_defect
    FROM $flagged_loads
    WHERE _loaded_at IS NOT NULL
), rates AS (
    SELECT load_date, metric, count(*) AS loaded_rows, avg(is_defect::INT) AS defect_rate,
        median(avg(is_defect::INT)) OVER (PARTITION BY metric) AS usual_rate
    FROM defects
    GROUP BY load_date, metric
)
SELECT *, median(abs(defect_rate - usual_rate)) OVER (PARTITION BY metric) AS usual_spread,
    defect_rate - usual_rate > greatest(0.05, 5 * usual_spread) AS anomalous
FROM rates
