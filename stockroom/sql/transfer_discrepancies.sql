-- Received outlet transfers whose sent and received units differ.
SELECT sm_id, product_id, source_outlet_id, outlet_id, received_at, count, received,
  CAST(count - received AS DECIMAL(18,5)) AS difference
FROM movement_lines WHERE type = 'OUTLET' AND status = 'RECEIVED' AND count IS DISTINCT FROM received
