-- The feed lines that the collector publishes.
-- uses: messages.feed, decoded
SELECT * FROM decoded
WHERE lang = 'en' AND if(
  lon IS NOT NULL,
  lon BETWEEN -0.2287 AND -0.0294 AND lat BETWEEN 51.4110 AND 51.5755,
  has_box AND list_min(xs) <= -0.0294 AND list_max(xs) >= -0.2287
          AND list_min(ys) <= 51.5755 AND list_max(ys) >= 51.4110
)
