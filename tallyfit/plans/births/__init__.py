"""Jobs for ingesting birth registers, imputing missing values and modelling birth weight."""
