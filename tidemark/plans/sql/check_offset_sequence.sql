-- Messages whose offset is not the previous offset + 1 within their topic partition.
SELECT topic, "partition", "offset", previous_offset FROM (
    SELECT topic, "partition", "offset",
        lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous_offset
    FROM quote_messages
) WHERE previous_offset IS NOT NULL AND "offset" <> previous_offset + 1
