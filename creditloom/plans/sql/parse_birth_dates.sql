-- Each member's keyed-in birth date as an instant.
WITH split AS (
    SELECT
        id,
        date_of_birth,
        regexp_extract(
            trim(date_of_birth, ' '),
            '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:Z|([+-])(\d\d):(\d\d))?)?$',
            ['day', 'hh', 'mm', 'ss', 'sign', 'zone_hh', 'zone_mm']
        ) AS part
    FROM members
),
numbers AS (
    SELECT
        id,
        date_of_birth,
        try_cast(part.day AS DATE) AS day,
        coalesce(try_cast(part.hh AS INTEGER), 0) AS hh,
        coalesce(try_cast(part.mm AS INTEGER), 0) AS mm,
        coalesce(try_cast(part.ss AS INTEGER), 0) AS ss,
        CASE WHEN part.sign = '-' THEN -1 ELSE 1 END AS sign,
        coalesce(try_cast(part.zone_hh AS INTEGER), 0) AS zone_hh,
        coalesce(try_cast(part.zone_mm AS INTEGER), 0) AS zone_mm
    FROM split
)
SELECT
    id AS member_id,
    CASE
        WHEN year(day) BETWEEN 1678 AND 2261 AND hh < 24 AND mm < 60 AND ss < 60
            AND zone_mm < 60 AND zone_hh * 60 + zone_mm <= 18 * 60
        THEN day::TIMESTAMP
            + to_seconds(hh * 3600 + mm * 60 + ss - sign * (zone_hh * 3600 + zone_mm * 60))
    END AS born_at,
    CASE
        WHEN date_of_birth IS NULL THEN 'missing'
        WHEN born_at IS NULL THEN 'invalid'
        ELSE 'parsed'
    END AS outcome
FROM numbers
