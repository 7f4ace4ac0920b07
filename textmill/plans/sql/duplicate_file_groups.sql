-- Contents shared by two or more landed files.
SELECT sha256(content) AS digest, CAST(any_value(octet_length(content)) AS BIGINT) AS n_bytes,
  CAST(count(*) AS BIGINT) AS n_files, list_sort(list(path)) AS paths
FROM landed_files GROUP BY 1 HAVING count(*) >= 2
