-- Quarantined vibration rows.
@quarantined_vibration@
