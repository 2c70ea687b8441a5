-- directory_primary_document: reference result in DuckDB SQL over the delivered tables.
WITH listed AS (
    SELECT cik, name AS company_name, tickers[1] AS ticker, unnest(filings.recent.accessionNumber) AS accession_number,
           generate_subscripts(filings.recent.accessionNumber, 1) AS pos, filings.recent.primaryDocument AS docs
    FROM company_directory
)
SELECT cik, accession_number, any_value(company_name) AS company_name, any_value(ticker) AS ticker,
       arg_min(docs[pos], pos) AS primary_document, CAST(count(*) AS INTEGER) AS listed_count
FROM listed GROUP BY cik, accession_number
