"""Jobs for cleaning and pricing scraped used-car adverts."""
