-- Age, tenure, identity flag and demographics of each member.
-- uses: _extract, parse_birth_dates
SELECT
    member_id,
    floor((epoch_us(as_of) - epoch_us(born_at)) / 86400e6)::BIGINT AS member_age,
    floor((epoch_us(as_of) - epoch_us(created_at)) / 86400e6)::BIGINT AS member_tenure,
    (aadhar_number IS NOT NULL)::INTEGER AS is_aadhar_verified,
    gender,
    occupation,
    caste_category,
    marital_status
FROM _extract, members
JOIN parse_birth_dates ON member_id = id
