-- uses: load_first_backfill
SELECT * FROM load_first_backfill WHERE table_name != 'processed_files'
UNION ALL
SELECT 'processed_files', (count(*) + 999) // 1000 FROM latest_records
