-- search_hits_to_events: reference result in DuckDB SQL over the delivered tables.
WITH h AS (
    SELECT _id, strpos(_id, ':') > 0 AS has_colon,
           replace(split_part(_id, ':', 1), '-', '') AS acc,
           COALESCE(_source.root_forms[1], _source.form_type) AS filing_type,
           _source.file_date AS filed_date, _source.period_of_report AS period_of_report
    FROM search_hits
), k AS (
    SELECT *, CASE WHEN NOT has_colon THEN NULL
                   WHEN regexp_matches(substr(acc, 1, 10), '^[0-9]{10}$') THEN CAST(CAST(substr(acc, 1, 10) AS BIGINT) AS VARCHAR)
                   ELSE '' END AS cik
    FROM h
), listed AS (
    SELECT cik, replace(unnest(filings.recent.accessionNumber), '-', '') AS acc,
           generate_subscripts(filings.recent.accessionNumber, 1) AS pos, filings.recent.primaryDocument AS docs
    FROM company_directory
), docs AS (
    SELECT cik, acc, arg_min(docs[pos], pos) AS doc FROM listed GROUP BY cik, acc
), j AS (
    SELECT k.*, d.name, d.tickers[1] AS ticker0, COALESCE(x.doc, '') AS doc
    FROM k LEFT JOIN company_directory d ON d.cik = k.cik LEFT JOIN docs x ON x.cik = k.cik AND x.acc = k.acc
)
SELECT CASE WHEN has_colon THEN COALESCE(name, '') ELSE '' END AS company_name,
       CASE WHEN has_colon THEN COALESCE(ticker0, '') ELSE '' END AS ticker,
       CASE WHEN has_colon THEN cik ELSE '' END AS cik,
       filing_type, filed_date, period_of_report,
       CASE WHEN NOT has_colon THEN ''
            WHEN doc <> '' THEN 'https://filings.example.org/Archives/data/' || cik || '/' || acc || '/' || doc
            ELSE 'https://filings.example.org/cgi-bin/browse?action=getcompany&CIK=' || cik || '&type=' || COALESCE(filing_type, '')
                 || '&dateb=&owner=include&count=1' END AS filing_url,
       'search_api' AS source
FROM j
