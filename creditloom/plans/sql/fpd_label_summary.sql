-- The size and share of each class.
-- uses: fpd_label
SELECT
    (SELECT count(*) FROM loan_installments WHERE installment_number = 1) AS first_installments,
    count(*) AS labelled,
    count(*) FILTER (fpd = 1) AS defaults,
    count(*) FILTER (fpd = 0) AS non_defaults,
    round_even(100 * defaults / nullif(labelled, 0), 2) AS default_pct,
    round_even(100 * non_defaults / nullif(labelled, 0), 2) AS non_default_pct
FROM fpd_label
