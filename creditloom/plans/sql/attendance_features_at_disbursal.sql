-- The borrower's recent attendance and longest absence before each payout.
-- uses: _payouts, _roll_calls
WITH latest AS (
    SELECT p.loan_id, p.member_id, m.id AS meeting_id
    FROM _payouts p
    JOIN meeting_records m ON m.group_id = p.group_id AND meeting_date < cutoff
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY meeting_date DESC, m.id DESC) <= 5
),
recent AS (
    SELECT loan_id, sum(present) AS came
    FROM latest
    JOIN attendance_records USING (member_id, meeting_id)
    GROUP BY loan_id
),
streaks AS (
    SELECT loan_id, count(*) AS misses
    FROM _payouts p
    JOIN _roll_calls r ON r.member_id = p.member_id AND meeting_date < cutoff
    WHERE missed
    GROUP BY loan_id, streak
)
SELECT
    loan_id,
    coalesce(came, 0)::BIGINT AS last5_meetings_attendance,
    coalesce(max(misses), 0) AS max_consecutive_missed
FROM _payouts
LEFT JOIN recent USING (loan_id)
LEFT JOIN streaks USING (loan_id)
GROUP BY loan_id, came
