log_rows AS (@log_rows@),
vib_rows AS (@vib_rows@),
aligned AS (@aligned(hour)@),
filled AS (@filled@),
features AS (@features@)
