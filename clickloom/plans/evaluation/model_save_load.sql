SELECT 'embedding' AS kind, table_name AS name, token AS entry, embedding AS numbers FROM embedding_weights
UNION ALL
SELECT 'linear', table_name, token, [linear_weight] FROM embedding_weights
UNION ALL
SELECT 'bias', layer, '0', bias FROM layer_weights
UNION ALL
SELECT 'kernel', layer, (generate_subscripts(kernel, 1) - 1)::VARCHAR, unnest(kernel) FROM layer_weights
