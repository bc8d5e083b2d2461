-- Numbers in the message are rounded half up from their shortest decimal form.
alerts AS (
    SELECT
        site AS wiki,
        minute_start AS window_start,
        md5(epoch_us(minute_start) || ' ' || site) AS alert_id,
        severity,
        edits AS edit_count,
        baseline,
        minute_start + INTERVAL 90 SECOND AS detected_at,
        severity || ': ' || site || ' had ' || edits || ' edits/min (baseline: '
            || round(baseline::VARCHAR::DECIMAL(38, 20), 1) || ') — '
            || round((edits / baseline)::VARCHAR::DECIMAL(38, 20), 1) || 'x normal' AS message
    FROM spikes
)
