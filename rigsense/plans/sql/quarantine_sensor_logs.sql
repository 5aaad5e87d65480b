-- Quarantined log rows.
@quarantined_logs@
