-- Each member's longest run of missed meetings.
-- uses: stream_missed_meeting_runs
SELECT member_id, max_consecutive_missed
FROM stream_missed_meeting_runs
