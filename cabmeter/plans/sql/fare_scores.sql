SELECT trip_id, is_training, target_total_amount, predicted_total_amount FROM scored
