"""Jobs on a follow graph ``(user_id, follows_id)``: loading, popularity, similarity and recommendations."""
