SELECT * FROM refreshed_flat
