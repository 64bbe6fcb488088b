SELECT invoice_id, source_system, _modified, total_amount FROM invoice_headers WHERE _modified >= TIMESTAMPTZ '2025-02-27 00:00:00+00' AND NOT _deleted
