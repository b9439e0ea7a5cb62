SELECT * REPLACE (upper(ticker) AS ticker)
FROM vendor_frames
WHERE failure IS NULL AND len(bar_times) > 0 AND frame_id NOT IN (
    SELECT frame_id
    FROM (SELECT frame_id, unnest(bar_times) AS bar_time FROM vendor_frames)
    WHERE try_cast(regexp_extract(bar_time, '^\d{4}-\d{2}-\d{2}') AS DATE) IS NULL
)
