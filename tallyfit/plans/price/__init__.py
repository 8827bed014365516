"""Jobs that predict the nightly price of a listing."""
