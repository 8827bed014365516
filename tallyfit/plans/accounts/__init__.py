"""Jobs for revenue by vendor and loss risk by business unit."""
