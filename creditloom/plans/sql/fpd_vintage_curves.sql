-- Each payout quarter's loans by label and month on book, and how many had turned non-performing.
-- uses: fpd_label
WITH labelled AS (
    SELECT id, disbursed_at, max(fpd) AS fpd
    FROM loan_accounts
    JOIN fpd_label ON loan_id = id
    WHERE disbursed_at IS NOT NULL
    GROUP BY id, disbursed_at
), months AS (
    SELECT *, unnest(range(date_diff('month', disbursed_at, TIMESTAMP '2025-07-01'))) AS month
    FROM labelled
), observed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM loan_ageing_snapshot
        WHERE loan_account_id = id
            AND npa_classification IS DISTINCT FROM 'standard'
            AND date_diff('month', disbursed_at, snapshot_date) <= month
    ) AS troubled
    FROM months
)
SELECT
    date_trunc('quarter', disbursed_at)::TIMESTAMP AS vintage_start,
    fpd,
    month::INTEGER AS months_on_book,
    count(*) AS loans,
    count(*) FILTER (troubled) AS npa_loans,
    npa_loans / loans AS npa_rate
FROM observed
GROUP BY vintage_start, fpd, months_on_book
