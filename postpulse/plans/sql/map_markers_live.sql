-- uses: markers, styles
SELECT msg_id, lon, lat, polarity, sentiment, color, fill_color,
  0.5::DOUBLE AS fill_opacity, 200::BIGINT AS radius,
  array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(sentiment, ' ')], ' ')
    || ', ' || polarity_text AS caption
FROM markers JOIN styles USING (sentiment)
