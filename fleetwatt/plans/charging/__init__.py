"""Jobs for chargers, charging sessions and bus battery metrics."""
