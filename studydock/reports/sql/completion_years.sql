-- uses: timed_studies
SELECT DISTINCT year FROM timed_studies WHERE year BETWEEN 1990 AND 2030 ORDER BY year DESC
