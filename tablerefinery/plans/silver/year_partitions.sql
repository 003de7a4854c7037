SELECT count(*) AS years FROM $rows_per_partition
