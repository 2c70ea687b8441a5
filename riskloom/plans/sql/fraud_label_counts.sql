-- fraud_label_counts: reference result in DuckDB SQL over the delivered tables.
SELECT count(*) AS total_providers,
       count(*) FILTER (WHERE PotentialFraud = 'Yes') AS fraud_providers,
       count(*) FILTER (WHERE PotentialFraud IS DISTINCT FROM 'Yes') AS non_fraud_providers
FROM provider_labels
