-- uses: full_report
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, disbursementid, customername, mobileno,
       branchcode, overdueamount, total_attempts, any_connected, max_call_duration,
       best_disposition, best_date, best_source_text, all_messages, total_collected, day_30_jun_26
FROM full_report
