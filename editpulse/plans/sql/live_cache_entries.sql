SELECT * FROM latest_cache
WHERE written_at <= TIMESTAMPTZ '2025-04-13 12:00:00+00'
    AND expires_at > TIMESTAMPTZ '2025-04-13 12:00:00+00'
