"""Jobs for predicting customer response to a call campaign."""
