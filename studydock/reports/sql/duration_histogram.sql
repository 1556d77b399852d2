-- uses: timed_studies
SELECT bucket, count(*) AS count, min(days) AS sort_key
FROM timed_studies
WHERE healthy_volunteers
GROUP BY bucket
ORDER BY sort_key
