-- The stored profile with NULL label columns appended.
SELECT *, NULL::BOOLEAN AS is_lookup_flag, NULL::VARCHAR AS lookup_class FROM key_profile
