-- Every cell of the numeric model input.
-- uses: fpd_label, _pruned_cells, one_hot_encoding
SELECT
    installment_id,
    feature,
    CASE
        WHEN regexp_full_match(feature, 'max_(overdue_(0_30|31_60)|par(30|90)_amount)(_log)?')
        THEN coalesce(value, 0)
        ELSE value
    END AS value,
    fpd
FROM (SELECT * FROM _pruned_cells UNION ALL SELECT * FROM one_hot_encoding)
JOIN fpd_label USING (installment_id)
